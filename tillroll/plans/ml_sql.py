"""Plain-SQL statements of the classifier figures that do not depend on the trained model."""

from __future__ import annotations

from tillroll.plans import sql

_SCORABLE = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))"
    for c in (
        "user_id",
        "total_orders",
        "total_items_purchased",
        "total_spend",
        "avg_item_spend",
        "avg_order_value",
        "unique_categories_bought",
    )
)

TRAIN_INTEREST_MODEL_SQL = sql.with_ctes(
    *sql.ALL_TABLES,
    select="""SELECT favorite_category AS class, count(*) AS n_rows FROM user_features
WHERE favorite_category IS NOT NULL GROUP BY favorite_category""",
)
VALIDATE_PREDICTIONS_SQL = sql.with_ctes(
    *sql.ALL_TABLES,
    select=f"""SELECT count(*) FILTER (WHERE {_SCORABLE}) AS n_scored,
       count(*) FILTER (WHERE {_SCORABLE}) > 0 AS passed FROM user_features""",
)
DAILY_PREDICTION_REFRESH_SQL = sql.with_ctes(
    *sql.ALL_TABLES,
    select=f"""SELECT count(*) AS n_rows, count(*) FILTER (WHERE {_SCORABLE}) AS n_scored,
       count(*) FILTER (WHERE {_SCORABLE}) > 0 AS passed FROM user_features""",
)

"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds its
letters: the first one's vector rotated twice, times the second's rotated once,
times the third's. A text is the bundle (sum) of its trigrams' vectors, a language
the bundle of its texts. A document gets the language whose bundle has the
largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import labelled_sample

DIMENSIONS = 1024
#: Symbols that letters are told apart by: 0 stands between words, others are letters (rare scripts share them).
SYMBOLS = 256
#: Characters of a text that are turned into trigrams together.
BLOCK = 1 << 20


def _symbols() -> np.ndarray:
    """Symbol of every code point of the basic plane: small and capital letters share one."""
    table = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = 1 + ord(low[0]) % (SYMBOLS - 1)
    return table


class Profiles:
    """Turns texts into bundles of trigram vectors."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 7):
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))
        self.third, self.second, self.first = (np.roll(letters, k, axis=1) for k in (0, 1, 2))
        self.symbols = _symbols()
        self.dimensions = dimensions

    def bundle(self, text: str | None) -> np.ndarray | None:
        """Sum of the vectors of all trigrams of the text; none if the text has no letter."""
        total = None
        for start in range(0, len(text or ""), BLOCK):
            codes = np.frombuffer(text[start : start + BLOCK + 2].encode("utf-32-le", "replace"), np.uint32)
            known = self.symbols[np.minimum(codes, 0xFFFF)]
            marks = np.zeros(len(known) + 2, np.uint32)
            marks[1:-1] = known
            marks = marks[np.concatenate(([True], (marks[1:] != 0) | (marks[:-1] != 0)))]
            if not marks.any():
                continue
            grams, counts = np.unique((marks[:-2] << 16) | (marks[1:-1] << 8) | marks[2:], return_counts=True)
            own = np.zeros(self.dimensions, np.float32)
            for k in range(0, len(grams), 4096):
                part = grams[k : k + 4096]
                bound = self.first[part >> 16] * self.second[(part >> 8) & 255] * self.third[part & 255]
                own += counts[k : k + 4096].astype(np.float32) @ bound.astype(np.float32)
            total = own if total is None else total + own
        return total


def learn_languages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", most: int = 4000
) -> tuple[list, np.ndarray]:
    """Languages and their unit-length bundles, from about `most` labelled rows at most.

    Each text counts alike, whatever its length. Rows without a language or
    without a letter teach nothing.
    """
    profiles, sums = Profiles(), {}
    sample = labelled_sample(documents, lang_column, id_column, most).select(lang_column, text_column)
    for lang, text in sample.toLocalIterator():
        own = profiles.bundle(text)
        if own is not None and (norm := np.linalg.norm(own)):
            sums[lang] = sums.get(lang, 0) + own / norm
    langs = sorted(sums)
    vectors = np.array([sums[lang] / np.linalg.norm(sums[lang]) for lang in langs], np.float32)
    return langs, vectors.reshape(len(langs), DIMENSIONS)


def _judge(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, vectors = model.value
        profiles = Profiles()
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1).to_pylist():
                own = profiles.bundle(text)
                if own is None or not langs:
                    names.append("und")
                    scores.append(0.0)
                    continue
                cosine = vectors @ own / (np.linalg.norm(own) or 1.0)
                best = int(np.argmax(cosine))
                names.append(langs[best])
                scores.append(float(np.clip(cosine[best], 0.0, 1.0)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang", "score"]
            )

    return run


def identify_languages(
    documents: DataFrame, model: tuple[list, np.ndarray], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, lang, score) per document; score is the cosine with the chosen language, from 0 to 1.

    A null text or one without a letter is `und` with score 0; ties go to the
    language first in alphabetical order.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return docs.mapInArrow(_judge(spark.sparkContext.broadcast(model)), "id long, lang string, score double")

"""Reading and writing: raw feed tables, snapshot files, landing layouts and stored tables."""

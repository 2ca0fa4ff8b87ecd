"""A six-product export used by several tests.

Made up for the tests: a dangling link (A to Z), a one-way training link (A to C), links
across folds, a two-word group, a rank of -1, a title that mentions ``Id:`` and a
discontinued product.
"""

from __future__ import annotations

FOLD0 = """Id:   0
ASIN: A
  title: Notes on the Id: A Primer
  group: Book
  salesrank: 100000
  similar: 3  B  C  Z
  reviews: total: 2  avg rating: 4

Id:   1
ASIN: B
  title: Scènes d'été
  group: Music
  salesrank: 200000
  similar: 1  A
  reviews: total: 1  avg rating: 5

Id:   2
ASIN: C
  title: Kart Rally
  group: Video Games
  salesrank: 50000
  similar: 1  D
  reviews: total: 1  avg rating: 3
"""

FOLD1 = """Id:   3
ASIN: D
  title: The "Second" Primer
  group: Book
  salesrank: 300000
  similar: 3  A  B  E
  reviews: total: 2  avg rating: 4.5

Id:   4
ASIN: E
  title: Harbour Lights
  group: DVD
  salesrank: -1
  similar: 1  D
  reviews: total: 0  avg rating: 0

Id:   5
ASIN: F
  discontinued product
"""


def line_rows(files: dict[str, str]) -> list[tuple[str, int, str]]:
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n")):
            rows.append((name, i, line))
    return rows


def sample_lines(spark, files: dict[str, str] | None = None):
    files = files or {"fold0/part-00000": FOLD0, "fold1/part-00000": FOLD1}
    return spark.createDataFrame(line_rows(files), "file string, line_no bigint, value string")

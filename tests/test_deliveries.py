"""Later deliveries, fold folders, reviews and baselines against hand-worked rows.

All records, reviews and coefficients here are made up for the tests.
"""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from linkreg.operators.reviews import parse_reviews, review_features
from linkreg.operators.validation import baseline_comparison, holdout_rank_correlation
from linkreg.plans import delivery_jobs
from linkreg.plans.catalog_jobs import category_report_job, review_ingest_job
from linkreg.sources.export_text import read_blocks
from tests.sample_catalog import FOLD0, FOLD1, line_rows, sample_lines


def record(number: int, key: str, group: str = "Book", rank: str = "100", similar: str = "0", rating: str = "4", title: str = "T") -> str:
    return f"Id:   {number}\r\nASIN: {key}\r\n  title: {title}\r\n  group: {group}\r\n  salesrank: {rank}\r\n  similar: {similar}\r\n  reviews: total: 1  avg rating: {rating}\r\n\r\n"


def gone(number: int, key: str) -> str:
    return f"Id: {number}\nASIN: {key}\n  discontinued product"


def write_tables(spark, folder: str, old: dict[str, str], new: dict[str, str]) -> str:
    spark.createDataFrame(line_rows(old), "file string, line_no bigint, value string").write.parquet(f"{folder}/catalog_lines.parquet")
    spark.createDataFrame(list(new.items()), "path string, content string").write.parquet(f"{folder}/update_files.parquet")
    return folder


def test_every_kind_of_change(spark, tmp_path):
    old = [
        record(0, "SAME", similar="3  x  y  x"), record(1, "RANK"), record(2, "LINKS", similar="3  x  y  x"), record(3, "GROUP"),
        record(4, "RATING"), record(5, "GONE"), gone(6, "STAYS") + "\n", gone(7, "BACK") + "\n", record(8, "ABSENT"),
        record(90, "NEWER"), record(9, "TWICE", rank="1"), record(10, "TWICE", rank="2"), record(11, "BAD"),
    ]
    new = [
        record(100, "SAME", similar="3  y  x  x", title="Another title"), record(101, "RANK", rank="7"), record(102, "LINKS", similar="3  x  y  y"),
        record(103, "GROUP", group="book"), record(104, "RATING", rating="4.5"), gone(105, "GONE") + "\r", gone(106, "STAYS") + "\r\n",
        record(107, "BACK"), record(80, "NEWER", rank="5"), record(108, "TWICE", rank="2"), record(109, "BAD", rank="n/a"),
        record(110, "ADDED"), record(111, "ADDED", rank="9"), gone(112, "ADDED-GONE"),
    ]
    tables = write_tables(spark, str(tmp_path), {"fold0/a": "".join(old)}, {"fold0/u": "".join(new[:6]), "fold1/u": "".join(new[6:])})
    found = {r["product_id"]: tuple(r)[1:] for r in delivery_jobs.catalog_changes_from_tables(spark, tables).collect()}
    assert found == {
        "SAME": ("same", 100, 100), "RANK": ("changed", 100, 7), "LINKS": ("changed", 100, 100), "GROUP": ("changed", 100, 100),
        "RATING": ("changed", 100, 100), "GONE": ("discontinued", 100, 0), "STAYS": ("same", 0, 0), "BACK": ("changed", 0, 100),
        "TWICE": ("same", 2, 2), "ADDED": ("added", None, 9), "ADDED-GONE": ("added", None, 0),
    }


def test_fold_folders_hold_every_record_once(spark, tmp_path):
    listed_again = FOLD1.replace("ASIN: D", "ASIN: A") + "\nId:   7\n  title: no key\n"
    tables = write_tables(spark, str(tmp_path), {"fold0/part-0": FOLD0, "fold1/part-0": listed_again}, {})
    old = read_blocks(spark.read.parquet(f"{tables}/catalog_lines.parquet"))
    dealt = delivery_jobs.make_folds_job(spark, tables, k=3, seed=5, out_dir=f"{tmp_path}/out").collect()
    fold = {r["record_id"]: r["fold"] for r in dealt}
    assert sorted((r["record_id"], r["product_id"]) for r in dealt) == [(0, "A"), (1, "B"), (2, "C"), (3, "A"), (4, "E"), (5, "F"), (7, None)]
    assert fold[0] == fold[3] and set(fold.values()) <= {0, 1, 2}
    new = read_blocks(delivery_jobs.load_text_export(spark, f"{tmp_path}/out/export", f"{tmp_path}/lines"))
    number = {r["block"]: int(r["block"].split()[1]) for r in old.collect()}
    assert sorted((r["fold"], r["block"]) for r in new.collect()) == sorted((fold[n], block) for block, n in number.items())
    with pytest.raises(ValueError, match="two folds"):
        delivery_jobs.make_folds_job(spark, tables, k=1)


def test_folds_are_balanced_and_independent_of_row_order(spark):
    ids = spark.range(50_000).selectExpr("id as record_id", "concat('P', id) as product_id")
    fold = delivery_jobs.changes.assigned_fold(ids["product_id"], ids["record_id"], 5, 1)
    counts = {r["fold"]: r["count"] for r in ids.groupBy(fold.alias("fold")).count().collect()}
    assert sorted(counts) == [0, 1, 2, 3, 4] and all(abs(n - 10_000) < 500 for n in counts.values())


def test_refresh_starts_from_saved_and_linked_coefficients(spark, tmp_path):
    """One round on four products, worked by hand: the gradient is -2 (y - b.x) x + 2 mu b + 4 lam (sum over links of b - b_other)."""
    old = {"fold0/a": record(0, "A", similar="1  B", rating="1") + record(1, "B", rating="1") + record(2, "HELD")}
    new = {"fold0/u": record(10, "N", similar="4  A  B  B  HELD", rating="2", rank="300000") + record(11, "Z", similar="1  N", rating="0") + record(12, "BAD", rank="?"), "fold1/u": record(13, "HELD")}
    tables, day = write_tables(spark, str(tmp_path), old, new), datetime.datetime(2024, 1, 1)
    unit = [0.0] * 11
    saved = [("r", 5, "A", [*unit, 1.0], day), ("r", 5, "B", [*unit, 4.0], day), ("r", 6, "Z", [*unit, 9.0], day)]
    spark.createDataFrame(saved, "run_id string, iteration int, product_id string, beta array<double>, written_at timestamp_ntz").write.parquet(f"{tables}/model_checkpoints.parquet")
    run = [("r", 1, 0.5, 0.25, 0.01, 0.5, 0.0, 1, "outgoing", 1, "stopped")]
    spark.createDataFrame(
        run, "run_id string, held_out_fold int, mu double, lam double, gain double, power double, epsilon double, max_iter int, mode string, checkpoint_every int, status string"
    ).write.parquet(f"{tables}/train_runs.parquet")
    found = {r["id"]: r for r in delivery_jobs.model_refresh_job(spark, tables, "r", 5, f"{tmp_path}/out").collect()}
    assert {k: r["start"] for k, r in found.items()} == {"A": "saved", "B": "saved", "N": "neighbors", "Z": "zero"}
    # Ratings of the last slot start at 1, 4, (1 + 4 + 4) / 3 and 0; the group's slot, where x is 5, at 0.
    expected = {
        "A": 1 - 0.01 * (-2 * (0.001 - 1) * 1 + 1 + (1 - 4)), "B": 4 - 0.01 * (-2 * (0.001 - 4) * 1 + 4),
        "N": 3 - 0.01 * (-2 * (3 - 6) * 2 + 3 + (3 - 1) + 2 * (3 - 4)), "Z": 0 - 0.01 * (0 - 3),
    }
    assert {k: r["beta"][11] for k, r in found.items()} == pytest.approx(expected)
    assert found["N"]["beta"][10] == pytest.approx(0.01 * 2 * (3 - 6) * 5)
    assert [r["product_id"] for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()] == ["BAD"]
    assert spark.read.parquet(f"{tmp_path}/out/catalog").count() == 7


REVIEWS = """Id:   1
ASIN: A
  title: nice  customer: X  rating: 5  votes:   1  helpful:   1
  reviews: total: 9  downloaded: 9  avg rating: 4
    2000-7-28  customer: A2JW  rating: 5  votes:  10  helpful:   9
    2001-2-29  customer: A2JX  rating: 5  votes:  10  helpful:   9
    2004-02-29 customer:A2JY rating:4 votes:0 helpful:0
  note: checked
    2001-1-1  customer:   rating: 5  votes:  10  helpful:   9
    2001-1-1  customer: B  rating: five  votes:  10  helpful:   9
    2001-1-1  customer: B  rating: 5  votes:  99999999999  helpful:   9
    2000-7-28  customer: A2JW  rating: 5  votes:  10  helpful:   9

Id:   2
  reviews: total: 1  avg rating: 4
    1999-12-31  customer: C  rating: 1  votes:   2  helpful:   3
Id:   3
ASIN: A
    1999-12-31  customer: C  rating: 1  votes:   2  helpful:   3"""


@pytest.mark.parametrize("chunk", [1, 2, 3, 5, 1 << 16])
def test_reviews_are_numbered_and_checked(spark, tmp_path, chunk):
    lines = sample_lines(spark, {"fold0/a": REVIEWS, "fold0/b": REVIEWS.replace("Id:   ", "Id:   1").replace("\n", "\r\n")})
    rows = parse_reviews(lines, str(tmp_path), chunk).where("record_id < 10").orderBy("record_id", "review_no").collect()
    good, day = [tuple(r)[:3] + tuple(r)[4:9] for r in rows if r["well_formed"]], datetime.date
    assert good == [
        (1, 0, "A", day(2000, 7, 28), "A2JW", 5, 10, 9), (1, 2, "A", day(2004, 2, 29), "A2JY", 4, 0, 0),
        (1, 6, "A", day(2000, 7, 28), "A2JW", 5, 10, 9), (2, 0, None, day(1999, 12, 31), "C", 1, 2, 3),
    ]
    assert [(r["record_id"], r["review_no"]) for r in rows if not r["well_formed"]] == [(1, 1), (1, 3), (1, 4), (1, 5)]


def test_malformed_reviews_are_kept_aside(spark, tmp_path):
    sample_lines(spark, {"fold0/a": REVIEWS}).write.parquet(f"{tmp_path}/catalog_lines.parquet")
    assert review_ingest_job(spark, str(tmp_path), f"{tmp_path}/out").count() == 4
    aside = spark.read.parquet(f"{tmp_path}/out/malformed").collect()
    assert sorted(r["review_no"] for r in aside) == [1, 3, 4, 5] and all("customer:" in r["text"] for r in aside)


def test_baselines_by_hand(spark):
    def node(key, group, label, fold):
        features = [0.0] * 12
        features[group], features[11] = 5.0, 1.0
        return key, features, label, fold

    nodes = [node("a", 0, 2.0, 0), node("b", 0, 4.0, 0), node("c", 1, 9.0, 0), node("t", 0, 1.0, 1), node("u", 2, 6.0, 1), node("v", 0, 7.0, 1)]
    edges = [("t", "a"), ("t", "a"), ("t", "c"), ("u", "b"), ("u", "c"), ("v", "b"), ("v", "t")]
    model = [("a", [0.0] * 11 + [3.0]), ("c", [0.0] * 11 + [6.0]), ("t", [1.0] * 12)]
    tables = (
        spark.createDataFrame(nodes, "id string, features array<double>, label double, fold int"), spark.createDataFrame(edges, "src string, dst string"),
        spark.createDataFrame(model, "id string, beta array<double>"),
    )
    found = {r["method"]: r for r in baseline_comparison(*tables, 1).collect()}
    # t links to a twice and to c, u to c; b has no model, so v cannot be scored.
    expected = {
        "model": (1 - 4) ** 2 + (6 - 6) ** 2, "linked_mean": (1 - 13 / 3) ** 2 + (6 - 9) ** 2,
        "group_mean": (1 - 3) ** 2 + (6 - 5) ** 2, "overall_mean": (1 - 5) ** 2 + (6 - 5) ** 2,
    }
    assert {k: r["sse"] for k, r in found.items()} == pytest.approx(expected) and {r["n_scored"] for r in found.values()} == {2}
    assert found["model"]["rmse"] == pytest.approx((9 / 2) ** 0.5)
    none = baseline_comparison(*tables, 7).collect()
    assert len(none) == 4 and {(r["n_scored"], r["sse"], r["rmse"]) for r in none} == {(0, None, None)}


CATEGORIES = """Id:   1
ASIN: A
  title: T
  group: Book
  salesrank: 30
  similar: 0
  categories: 5
   |Books[283155]|Subjects[1000]|Arts [& more][1]
   |Books[283155]|Subjects[2]|[7]
   |Books[283155]|Subjects[2]|No number
   |[139452]
  reviews: total: 0  avg rating: 0
"""


def test_categories_count_each_product_once(spark, tmp_path):
    second = CATEGORIES.replace("Id:   1", "Id:   2").replace("ASIN: A", "ASIN: B").replace("rank: 30", "rank: 50").replace("Subjects[2]|[7]", "Other[5]")
    older = CATEGORIES.replace("Id:   1", "Id:   0").replace("Books", "Old")
    sample_lines(spark, {"fold0/a": older + CATEGORIES + second}).write.parquet(f"{tmp_path}/catalog_lines.parquet")
    found = {r["category"]: tuple(r)[1:] for r in category_report_job(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert found == {
        "Books": (1, 2, 30), "Books|Subjects": (2, 2, 30), "Books|Subjects|Arts [& more]": (3, 2, 30), "Books|Subjects|": (3, 1, 30),
        "Books|Other": (2, 1, 50), "": (1, 2, 30),
    }
    aside = [r["text"] for r in spark.read.parquet(f"{tmp_path}/out/malformed").collect()]
    assert aside == ["   |Books[283155]|Subjects[2]|No number"] * 2


def test_review_features_look_at_the_past_only(spark):
    day = datetime.date
    rows = [("A", "x", 5, day(2001, 1, 1)), ("A", "x", 2, day(2001, 1, 1)), ("A", "y", 2, day(2001, 12, 31)), ("A", "z", 1, day(2002, 1, 2)), (None, "x", 1, day(2001, 1, 1))]
    reviews = spark.createDataFrame(rows, "product_id string, customer_id string, rating int, review_date date")
    nodes = spark.createDataFrame([("A",), ("B",)], "id string")
    found = {r["id"]: tuple(r)[1:] for r in review_features(nodes, reviews, day(2001, 12, 31), days=1).collect()}
    assert found == {"A": (3, 2, 3.0, day(2001, 12, 31), 1), "B": (0, 0, None, None, 0)}
    assert {r["id"]: r["n_reviews"] for r in review_features(nodes, reviews).collect()} == {"A": 4, "B": 0}


def test_rank_correlation_with_ties(spark):
    rows = [("b1", "Book", 10, 0.3), ("b2", "Book", 10, 0.1), ("b3", "Book", 40, 0.2), ("b4", "Book", 50, 0.2), ("m", "Music", 1, 0.1), ("v1", "Video", 5, 0.1), ("v2", "Video", 5, 0.2)]
    table = spark.createDataFrame(rows, "product_id string, product_group string, sales_rank long, prediction double")
    found = holdout_rank_correlation(table.selectExpr("product_id as id", "prediction"), table)
    # Positions of the books: 1.5, 1.5, 3, 4 by rank and 4, 1, 2.5, 2.5 by prediction.
    expected = np.corrcoef([1.5, 1.5, 3, 4], [4, 1, 2.5, 2.5])[0, 1]
    assert {r["product_group"]: (r["n"], r["spearman"]) for r in found.collect()} == {"Book": (4, pytest.approx(expected)), "Music": (1, None), "Video": (2, None)}


def test_ranks_are_predicted_where_the_latest_record_has_none(spark, tmp_path):
    old = record(0, "OWN") + record(1, "NEAR", rank="") + record(2, "NONE", rank="n/a") + record(3, "RANKED", rank="?") + record(4, "ZERO", rank="0") + gone(5, "GONE")
    new = record(10, "OWN", rank="", rating="2") + record(11, "NEAR", rank="x", similar="3  OWN  OWN  OTHER", rating="1") + record(13, "RANKED")
    tables, day = write_tables(spark, str(tmp_path), {"fold0/a": old}, {"fold0/u": new}), datetime.datetime(2024, 1, 1)
    saved = [("r", 1, k, [0.0] * 11 + [b], day) for k, b in (("OWN", 3.0), ("OTHER", 9.0), ("RANKED", 1.0))]
    spark.createDataFrame(saved, "run_id string, iteration int, product_id string, beta array<double>, written_at timestamp_ntz").write.parquet(f"{tables}/model_checkpoints.parquet")
    found = delivery_jobs.missing_rank_job(spark, tables, "r", 1, f"{tmp_path}/ranks").collect()
    assert sorted(map(tuple, found)) == [("NEAR", 11, "neighbors", 500000.0), ("NONE", 2, "none", None), ("OWN", 10, "own", 600000.0)]
    report = {r["product_group"]: r for r in delivery_jobs.model_monitoring_job(spark, tables, "r", 1, f"{tmp_path}/monitor").collect()}
    # Only RANKED has a usable delivered record, and none before.
    assert tuple(report["Book"])[1:] == (0, None, None, 1, pytest.approx(4 - 0.001), 0)

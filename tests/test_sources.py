"""Round trips of the readers and writers: delimited logs, feature tables, predictions and
sorted reports. Every row here is made up for the tests."""

import os
import tempfile

from pyspark.sql import functions as F

from convlens.plans import scoring
from convlens.schema import IMPRESSION_COLUMNS, VAL_START
from convlens.sources import outputs
from tests import rows as R


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="convlens-io-")


def _sorted(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_delimited_log_round_trip(spark):
    df = R.impressions(spark, [{"slot": 3, "item_brand_id": -1}, {"slot": 4, "shop_score_service": 0.5}, {"slot": 4, "is_trade": 1}])
    for labelled in (True, False):
        cols = IMPRESSION_COLUMNS if labelled else [c for c in IMPRESSION_COLUMNS if c != "is_trade"]
        path = os.path.join(_scratch(), "log")
        df.select(*cols).coalesce(1).write.option("header", True).option("sep", " ").csv(path)
        back = outputs.read_delimited_log(spark, path, labelled=labelled).drop("bad_record")
        assert back.columns == cols
        assert dict(back.dtypes) == dict(df.select(*cols).dtypes)
        # -1 stays -1 on read; cleaning is a separate step.
        assert _sorted(back, cols) == _sorted(df, cols)


def test_feature_tables_round_trip(spark):
    table = spark.createDataFrame(
        [(1, "train", 0, 1.5), (2, "train", 1, None), (3, "val", 0, 2.0), (4, "test", None, 0.25)],
        "instance_id bigint, split string, is_trade int, f double",
    )
    path = os.path.join(_scratch(), "features")
    outputs.write_features(table, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("split=")) == ["split=test", "split=train", "split=val"]
    back = outputs.read_features(spark, path)
    cols = ["instance_id", "split", "is_trade", "f"]
    assert _sorted(back, cols) == _sorted(table, cols)
    # A split is read alone by partition pruning.
    assert _sorted(back.filter(F.col("split") == "val"), ["instance_id"]) == [(3,)]


def test_predictions_keep_backups_and_expose_the_latest(spark):
    root = os.path.join(_scratch(), "predictions")
    assert outputs.latest_predictions(spark, root) is None
    first = spark.createDataFrame([(1, 0.1), (2, 0.2)], "instance_id bigint, predicted_score double")
    second = spark.createDataFrame([(1, 0.3), (2, 0.4), (3, 0.5)], "instance_id bigint, predicted_score double")
    p1 = outputs.publish_predictions(first, root, run_ts="20250925T000000Z")
    p2 = outputs.publish_predictions(second, root, run_ts="20250925T010000Z")
    assert p1 != p2
    latest = outputs.latest_predictions(spark, root)
    assert _sorted(latest, ["instance_id", "predicted_score"]) == [(1, 0.3), (2, 0.4), (3, 0.5)]
    assert _sorted(spark.read.parquet(p1), ["instance_id", "predicted_score"]) == [(1, 0.1), (2, 0.2)]
    assert abs(outputs.mean_score(latest) - 0.4) < 1e-12


def test_report_is_written_in_order(spark):
    df = spark.createDataFrame([(i, float((i * 37) % 11)) for i in range(1, 41)], "instance_id bigint, diff double")
    path = os.path.join(_scratch(), "report")
    outputs.write_report(df, path, [F.desc("diff"), F.asc("instance_id")])
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    lines = []
    for part in parts:
        with open(os.path.join(path, part)) as fh:
            body = fh.read().splitlines()
        assert body[0] == "instance_id,diff"
        lines += body[1:]
    got = [(int(a), float(b)) for a, b in (ln.split(",") for ln in lines)]
    assert got == sorted(got, key=lambda r: (-r[1], r[0])) and len(got) == 40


def _score_tables(spark) -> str:
    """Made-up scores and requests: request 1 has both tree scores, request 2 one; id 9 is unknown."""
    data_dir = _scratch()
    scores = [(1, "gbt_numeric", 0.5), (1, "gbt_categorical", 0.25), (2, "gbt_numeric", 0.5), (9, "gbt_numeric", 0.5), (5, "gbt_categorical", 0.25), (6, "gbt_categorical", 0.5)]
    df = spark.createDataFrame(scores, "instance_id long, model string, predicted_score double")
    df = df.select("instance_id", "model", F.lit(None).cast("int").alias("fold"), "predicted_score", F.lit("2025-09-25").cast("timestamp").alias("run_at"))
    df.write.parquet(f"{data_dir}/prediction_scores.parquet")
    R.impressions(spark, [{"instance_id": 1}, {"instance_id": 2}]).drop("is_trade").write.parquet(f"{data_dir}/ad_requests.parquet")
    validation = [{"instance_id": i, "context_timestamp": VAL_START, "is_trade": 1} for i in (5, 6)]
    R.impressions(spark, validation).write.parquet(f"{data_dir}/ad_impressions.parquet")
    return data_dir


def test_score_jobs_write_their_outputs(spark):
    data_dir, root = _score_tables(spark), _scratch()
    blend = scoring.weighted_blend(spark, data_dir, root=f"{root}/blend")
    assert [tuple(r) for r in blend.collect()] == [(1, 0.4)]
    assert _sorted(outputs.latest_predictions(spark, f"{root}/blend"), blend.columns) == [(1, 0.4)]

    aligned = scoring.align_scores(spark, data_dir, f"{root}/unmatched")
    assert sorted(r["instance_id"] for r in aligned.collect()) == [1, 2, 5, 6]
    assert [r["instance_id"] for r in spark.read.parquet(f"{root}/unmatched").collect()] == [9]

    worst = scoring.worst_predictions(spark, data_dir, path=f"{root}/worst")
    assert _sorted(worst, worst.columns) == [(1, 5, 1, 0.25, 0.75), (2, 6, 1, 0.5, 0.5)]
    assert spark.read.text(f"{root}/worst").first()[0] == "ordinal,instance_id,is_trade,predicted_score,diff"


def test_bad_numbers_are_reported_and_types_kept(spark):
    table = spark.createDataFrame(
        [(4085747692074532653, "train", 0, 0.1 + 0.2), (2, "train", 1, None), (3, "val", 0, 1e-17), (4, "test", None, 0.25)],
        "instance_id bigint, split string, is_trade int, f double",
    )
    path = os.path.join(_scratch(), "files")
    outputs.write_feature_files(table, path)
    test = spark.read.option("header", True).csv(f"{path}/test")
    assert test.columns == ["instance_id", "f"]
    back = outputs.read_feature_files(spark, path, table.schema)
    assert back.drop("bad_record").dtypes == table.dtypes and {r.bad_record for r in back.collect()} == {None}
    assert _sorted(back, table.columns) == _sorted(table, table.columns)

    # A made-up line whose label is no number.
    spark.createDataFrame([("instance_id,is_trade,f",), ("5,x,1.5",)], "value string").coalesce(1).write.mode("append").text(f"{path}/val")
    bad = outputs.read_feature_files(spark, path, table.schema).where("instance_id = 5").first()
    assert (bad.is_trade, bad.f, bad.bad_record) == (None, 1.5, "5,x,1.5")


def test_delimited_predictions(spark):
    root = os.path.join(_scratch(), "predictions")
    scores = spark.createDataFrame([(4085747692074532653, 0.1 + 0.2), (2, 1e-9)], "instance_id bigint, predicted_score double")
    path = outputs.publish_predictions(scores, root, sep=" ")
    assert {r.value for r in spark.read.text(path).collect()} == {"instance_id predicted_score", "4085747692074532653 0.30000000000000004", "2 1.0E-9"}
    cols = ["instance_id", "predicted_score"]
    assert _sorted(outputs.latest_predictions(spark, root, sep=" "), cols) == _sorted(scores, cols)

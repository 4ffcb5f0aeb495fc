"""The rows at both ends of a column."""

from mixcraft.operators.clean import first_and_last


def test_both_ends_with_ties_and_missing_values(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", None), ("d", 7.0), (None, 7.0)], "k string, x double")
    got = [(r.end, r["rank"], r.k, r.x) for r in first_and_last(df, "x", 2).collect()]
    assert got == [("lowest", 1, "a", 1.0), ("lowest", 2, "b", 1.0), ("highest", 1, "d", 7.0), ("highest", 2, None, 7.0)]
    assert len(first_and_last(df, "x", 10).collect()) == 8
    assert first_and_last(df.limit(0), "x", 3).count() == 0

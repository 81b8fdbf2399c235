"""The recommended session settings."""

from reelstats.session import RECOMMENDED, builder


def test_builder_applies_recommended_settings_and_overrides(spark):
    b = builder(spark_sql_shuffle_partitions="8")
    options = b._options
    for key, value in RECOMMENDED.items():
        assert options[key] == value
    assert options["spark.sql.shuffle.partitions"] == "8"

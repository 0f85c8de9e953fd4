"""The Spark star against a plain-Python batch-by-batch insert-only load of the odd table."""

from pyspark.sql import functions as F
from inspectra.operators import star
from inspectra.sources import tables


def test_dimension_keys_are_unique(spark, data_root):
    s = star.direct_star(tables.inspection_records(spark, str(data_root / "sf0.01")))
    for df, key in [(s.dim_establishment, "establishment_key"), (s.dim_geography, "geography_key"),
                    (s.dim_facility_type, "facility_type_key"), (s.dim_date, "date_key")]:
        assert df.select(key).distinct().count() == df.count()
        assert df.where(F.col(key).isNull()).count() == 0

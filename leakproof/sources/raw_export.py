"""The wide material export: declared schema, plain names, latest export per material."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakproof.sources.tables import MATERIAL_RAW, nan_to_null, table_path

# Declared schema of the raw export (no inference at read time).
RAW_SCHEMA = T.StructType([
    T.StructField("material_id", T.StringType()),
    T.StructField("info_smiles_nodes", T.StringType()),
    T.StructField("info_smiles_linkers", T.StringType()),
    T.StructField("info_symmetry_pointgroup", T.StringType()),
    T.StructField("info_topology", T.StringType()),
    T.StructField("info_density", T.DoubleType()),
    T.StructField("info_pld", T.DoubleType()),
    T.StructField("info_lcd", T.DoubleType()),
    T.StructField("info_natoms", T.LongType()),
    T.StructField("info_source", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

# Export column -> plain benchmark name.
RAW_RENAMES = {
    "material_id": "material_id",
    "info_smiles_nodes": "smiles_nodes",
    "info_smiles_linkers": "smiles_linkers",
    "info_symmetry_pointgroup": "point_group",
    "info_topology": "topology",
    "info_density": "density",
    "info_pld": "pld",
    "info_lcd": "lcd",
}


class MissingColumnsError(ValueError):
    pass


def require_columns(df: DataFrame, required: list[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing columns {missing}; available columns {sorted(df.columns)}")


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export as stored, read with the declared schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, MATERIAL_RAW))


def rename_raw(raw: DataFrame) -> DataFrame:
    """Keep the benchmark columns under plain names; NaN targets become null, text unchanged."""
    require_columns(raw, list(RAW_RENAMES))
    renamed = raw.select(*[F.col(src).alias(dst) for src, dst in RAW_RENAMES.items()])
    return nan_to_null(renamed, ["density", "pld", "lcd"])


def latest_export(raw: DataFrame) -> DataFrame:
    """One row per material: the latest export; ties go to the largest density.

    Exact copies count once.  Among distinct rows tied on the export time the
    largest density wins, null and NaN last.  Written as ``max(struct)`` per
    material so a material exported many times combines map-side.
    """
    cols = raw.columns
    dens = F.col("info_density")
    dens_ok = dens.isNotNull() & ~F.isnan(dens)
    key = F.struct(
        F.col("exported_at").alias("k1"),
        dens_ok.alias("k2"),
        F.when(dens_ok, dens).alias("k3"),
    )
    packed = F.struct(key.alias("key"), F.struct(*[F.col(c) for c in cols]).alias("row"))
    best = raw.groupBy("material_id").agg(F.max(packed).alias("__b"))
    return best.select(*[F.col(f"__b.row.{c}").alias(c) for c in cols])

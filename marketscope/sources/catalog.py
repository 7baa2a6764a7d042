"""Tables and views that users query by name.

Each publication writes a new version of the rows and then points the catalog's entry at it in one
step, so a reader gets the old rows or the new ones. A run that stops before that leaves the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketscope.sources.sinks import KEPT_VERSIONS, publish_layer, retire


def publish_object(df: DataFrame, root: str, name: str, version: str, kind: str = "table", keep: int = KEPT_VERSIONS) -> DataFrame:
    """Publish ``df`` as the table or view ``name`` (``schema.object``) and return it as read by that name.

    The newest ``keep`` versions stay. A table whose columns changed is entered anew. Readers
    that begin between its two steps don't find it.
    """
    if kind not in ("table", "view"):
        raise ValueError(f"kind must be table or view, not {kind}")
    spark = df.sparkSession
    schema, entry = name.split(".")
    quoted = f"`{schema}`.`{entry}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{root.rstrip('/')}/databases/{schema}'")
    path = publish_layer(df, root, name, version)
    if kind == "view":
        spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS SELECT * FROM parquet.`{path}`")
    else:
        _point_table(spark, quoted, path)
    retire(spark, root, name, keep)
    return spark.table(quoted)


def _point_table(spark: SparkSession, quoted: str, path: str) -> None:
    if spark.catalog.tableExists(quoted):
        columns = [(f.name, f.dataType) for f in spark.read.parquet(path).schema]
        if [(f.name, f.dataType) for f in spark.table(quoted).schema] == columns:
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{path}'")
            spark.catalog.refreshTable(quoted)
            return
        spark.sql(f"DROP TABLE {quoted}")
    spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{path}'")

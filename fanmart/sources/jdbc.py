"""Bulk export of a mart into a relational database through JDBC.

Rows are written by the executors in parallel, `num_partitions` connections
at a time, each inserting in batches of `batch_size`.  Writing a table is
per-partition transactional only, so a failed export can leave part of the
rows; export into a fresh table and swap it in the database, or truncate and
rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 mode: str = "overwrite", batch_size: int = 10_000, num_partitions: int = 8) -> None:
    """Write `df` to `table` at `url` (driver class and credentials in `properties`)."""
    opts = {"batchsize": str(batch_size), "numPartitions": str(num_partitions), "truncate": "true"}
    opts.update(properties or {})
    df.write.mode(mode).options(**opts).jdbc(url, table)


def export_marts(dim_user: DataFrame, user_metrics: DataFrame, url: str,
                 properties: dict[str, str] | None = None, **kwargs) -> None:
    """Write both marts, user dimension first, as the build order requires."""
    export_table(dim_user, url, "dim_user", properties, **kwargs)
    export_table(user_metrics, url, "user_metrics", properties, **kwargs)

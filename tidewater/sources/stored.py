"""Intermediate results kept as tables in the shared work folder.

Writing a result once cuts its lineage: several readers share one computation,
and a lost executor costs a re-read instead of a recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidewater.session import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    Every call takes a fresh folder, so runs never meet and nothing is
    overwritten; the work folder's owner decides how long tables are kept.
    """
    path = f"{work_dir(df.sparkSession)}/tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Convert a stream of postings into a changelog of insertions and retractions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillgrid.columns import POSTED_AT, SALE_ID
from tillgrid.shipping import ship_package

SIGN = "sign"

# Sales whose IDs differ only in this many low-order bits share one state store entry.
_PAGE_BITS = 8


def build_changelog(postings: DataFrame) -> DataFrame:
    """Emit each sale's new version with a ``sign`` of 1 and the superseded version with -1.

    Keyed state holds the latest version of each sale, in pages of up to 256 consecutive IDs. A
    batch accesses only the pages containing its sales, regardless of their age. Postings are
    deduplicated to the latest per sale before the shuffle to limit skew from hot keys. Integer
    columns must not contain nulls. Requires update output mode.
    """
    ship_package(postings.sparkSession)
    arrow_schema = to_arrow_schema(postings.schema)
    schema_ddl = postings.schema.toDDL()

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (batch.filter(_is_latest(batch)) for batch in batches)

    def update_page_state(
        page_key: tuple[int], pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = (
            [pa.ipc.read_record_batch(state.get[0], arrow_schema)]
            if state.exists
            else []
        )
        incoming = [
            pa.RecordBatch.from_pandas(pdf, arrow_schema, preserve_index=False)
            for pdf in pdfs
        ]
        versions = pa.concat_batches([*stored, *incoming])
        is_current = _is_latest(versions)
        signs = is_current.astype(np.int32) - (
            np.arange(len(versions)) < sum(map(len, stored))
        )
        if signs.any():
            state.update((versions.filter(is_current).serialize().to_pybytes(),))
            yield versions.append_column(SIGN, pa.array(signs)).filter(
                signs != 0
            ).to_pandas()

    paged_df = postings.mapInArrow(deduplicate_batches, schema_ddl).withColumn(
        "page", F.shiftright(SALE_ID, _PAGE_BITS)
    )
    return paged_df.groupBy("page").applyInPandasWithState(
        update_page_state,
        f"{schema_ddl}, {SIGN} int",
        "versions binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _is_latest(versions: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of the latest posting per sale, keeping the first row on ties."""
    sale_ids = versions[SALE_ID].to_numpy()
    timestamps = versions[POSTED_AT].cast(pa.int64()).to_numpy()
    descending_order = np.argsort(-timestamps, kind="stable")
    is_latest = np.zeros(len(versions), bool)
    is_latest[
        descending_order[np.unique(sale_ids[descending_order], return_index=True)[1]]
    ] = True
    return is_latest

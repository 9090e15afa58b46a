"""The largest sums per key that a task finds in one pass, with a bounded number of counters."""

import numpy as np
import pyarrow as pa


def summarise(counters):
    """A function over Arrow batches (src_ip, bytes) that returns at most ``counters`` sums and one row with the total.

    Whenever there are more sums, the largest that no longer fits is taken off all of
    them, and those at zero or below go.  Each such step takes at least ``counters``
    times that amount off the total, which bounds the error of every sum.
    """

    def run(batches):
        sums, total = None, 0.0
        for batch in batches:
            rows = pa.table({"src_ip": batch.column(0), "bytes": batch.column(1).cast(pa.float64())})
            total += float(rows["bytes"].to_numpy().sum())
            rows = rows if sums is None else pa.concat_tables([sums, rows])
            grouped = rows.group_by("src_ip").aggregate([("bytes", "sum")])
            values = grouped["bytes_sum"].to_numpy()
            if len(values) > counters:
                values = values - np.partition(values, len(values) - counters - 1)[len(values) - counters - 1]
            sums = pa.table({"src_ip": grouped["src_ip"], "bytes": values}).filter(pa.array(values > 0))
        if sums is not None:
            yield from sums.append_column("total", pa.nulls(sums.num_rows, pa.float64())).combine_chunks().to_batches()
            yield pa.record_batch({"src_ip": pa.nulls(1, pa.string()), "bytes": pa.nulls(1, pa.float64()), "total": pa.array([total])})

    return run

"""Arrow/pandas helper run inside tasks: one block of a minute series at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd


def local_ewma(alpha: float):
    """applyInPandas body: EWMA of one block started from a zero state.

    Rows come sorted by minute within the block.  ``pos`` is the 1-based
    position in the block and ``local`` the smoothed value as if the state
    before the block were zero; the true value adds the carried state times
    (1 - alpha) ** pos.
    """

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("minute")
        x = block["total_bytes"].to_numpy(dtype=np.float64)
        padded = pd.Series(np.concatenate([[0.0], x]))
        local = padded.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]
        return pd.DataFrame(
            {
                "minute": block["minute"].to_numpy(),
                "total_bytes": block["total_bytes"].to_numpy(),
                "block": block["block"].to_numpy(),
                "pos": np.arange(1, len(block) + 1, dtype=np.int64),
                "local": local,
            }
        )

    return run

"""Reading sorted rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The sorted rows again, in frames that never cut a group of equal keys."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(batch) if last.all() else int(np.flatnonzero(~last)[-1]) + 1
        if last.all() and held and not (held[-1][keys].iloc[-1] == batch[keys].iloc[0]).all():
            yield pd.concat(held, ignore_index=True)
            held = []
        if not last.all():
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held, batch = [], batch.iloc[cut:]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)

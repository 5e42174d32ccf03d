"""Named DataFrame transforms applied in order from configuration."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

Transform = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


def apply_transforms(
    df: DataFrame, names: Iterable[str], registry: Mapping[str, Transform]
) -> DataFrame:
    """Apply each named transform in order; an unknown name is logged and skipped.

    Every transform is lazy, so the chain becomes stacked projections that
    Catalyst collapses into one.
    """
    for name in names:
        fn = registry.get(name)
        if fn is None:
            log.warning("unknown transform %r skipped", name)
            continue
        df = df.transform(fn)
    return df

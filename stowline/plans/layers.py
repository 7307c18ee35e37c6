"""Run warehouse layers in order, with checkpoints for resuming after a failure."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from stowline.sources.store import Store

logger = logging.getLogger(__name__)


def run_layers(
    checkpoint: Store, layers: Mapping[str, Callable[[], object]], run_name: str = ""
) -> None:
    """Run ``layers`` in order, stopping at the first failure.

    Finished layers are recorded in ``checkpoint``, so the next call with the same ``run_name``
    resumes after them. Once all have finished, the next call starts from the first layer again.
    """
    finished = checkpoint.progress.get("finished", [])
    if checkpoint.progress.get("run") != run_name or finished == list(layers):
        finished = []
    for name, load_layer in layers.items():
        if name in finished:
            logger.info(
                "Skipping the %s layer, which finished before the restart", name
            )
            continue
        logger.info("Loading the %s layer", name)
        load_layer()
        finished = [*finished, name]
        with checkpoint.transaction():
            checkpoint.progress.update(run=run_name, finished=finished)

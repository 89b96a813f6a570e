"""Storage locations of a deployment's bronze, silver and gold tables."""

from dataclasses import dataclass
from typing import Self

from shoptrail.functions.added_columns import AddedColumn
from shoptrail.sources import dataset
from shoptrail.sources.sinks import AppendSink


@dataclass(frozen=True)
class Lakehouse:
    """The bronze and silver streaming sinks, each with its own checkpoint, and the gold path."""

    bronze: AppendSink
    silver: AppendSink
    gold: str
    added_columns: tuple[AddedColumn, ...] = ()

    @classmethod
    def under(cls, root: str, checkpoint_dir: str | None = None) -> Self:
        """Build the layout under ``root``, with checkpoints alongside the tables by default."""
        checkpoint_dir = checkpoint_dir or f"{root}/checkpoints"
        return cls(
            bronze=AppendSink(dataset.bronze_path(root), f"{checkpoint_dir}/bronze"),
            silver=AppendSink(dataset.silver_path(root), f"{checkpoint_dir}/silver"),
            gold=dataset.gold_path(root),
        )

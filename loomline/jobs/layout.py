"""Where a warehouse keeps its layers: catalog database names and storage folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from loomline.sinks.tables import ensure_layer


@dataclass(frozen=True)
class Layout:
    """A warehouse rooted at ``root`` (a shared folder), with one catalog database per layer.

    Tables are stored at ``<root>/<layer>/<table>`` and registered as
    ``<database>.<table>``.  Marts live in the gold layer by default.
    """

    root: str
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    marts: str | None = None

    @property
    def mart_layer(self) -> str:
        return self.marts or self.gold

    def table(self, layer: str, name: str) -> str:
        return f"{layer}.{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def create_layers(self, spark: SparkSession) -> None:
        for layer in dict.fromkeys([self.bronze, self.silver, self.gold, self.mart_layer]):
            ensure_layer(spark, layer, f"{self.root.rstrip('/')}/{layer}")

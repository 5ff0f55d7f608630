"""Access to a run's raw inputs and the parsed DataFrames that most reports use."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from copy import copy
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from caskline.operators.allowance_rules import parse_rules
from caskline.operators.cleaning import (
    get_key_accounts,
    parse_invoice_lines,
    with_raw_date,
)
from caskline.operators.products import listed_products, get_product_records
from caskline.operators.purchase_orders import parse_open_orders
from caskline.session import run_concurrently
from caskline.settings import hash_settings
from caskline.sources.tables import (
    get_input_file_metadata,
    read_input,
    repartition_if_small,
)


class Inputs:
    """The input files in a directory, each loaded and validated on first access.

    ``paths`` overrides the location of inputs stored elsewhere or under a different name.
    """

    def __init__(
        self, spark: SparkSession, folder: str, paths: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.paths = dict(paths or {})
        self._opened: dict[str, DataFrame] = {}
        self._versions: dict[str, str] = {}
        self._replaced: set[str] = set()

    @classmethod
    def of(cls, spark: SparkSession, source: Source, *required: str) -> Inputs:
        """Coerce ``source`` to ``Inputs`` and validate the ``required`` inputs before any processing starts."""
        inputs = source if isinstance(source, Inputs) else cls(spark, str(source))
        unvalidated_names = [
            name
            for name in required
            if name not in inputs._opened and name not in inputs._replaced
        ]
        run_concurrently(
            spark, [partial(inputs.raw, name) for name in unvalidated_names]
        )
        return inputs

    def raw(self, name: str) -> DataFrame:
        """Return an unparsed input with its declared schema."""
        if name not in self._opened:
            self._opened[name] = read_input(
                self.spark, self.folder, name, self.paths.get(name)
            )
        return self._opened[name]

    def version(self, *names: str) -> str:
        """Return a fingerprint of the inputs' file metadata, used to check whether an output was built from them."""
        for name in set(names) - set(self._versions):
            self._versions[name] = hash_settings(
                get_input_file_metadata(
                    self.spark, self.folder, name, self.paths.get(name)
                )
            )
        return hash_settings(*(self._versions[name] for name in names))

    def with_history(self, lines: DataFrame, *, is_copy: bool = False) -> Inputs:
        """Return a copy of these inputs that uses already parsed invoice lines, such as a stored or merged history.

        Unless ``is_copy`` marks them as a copy of ``invoice_lines``, they get a new version that no existing
        output matches.
        """
        inputs = copy(self)
        inputs.lines = inputs.spread_lines = lines
        if not is_copy:
            inputs._versions = self._versions | {"invoice_lines": uuid.uuid4().hex}
            inputs._replaced = {"invoice_lines"}
        return inputs

    @cached_property
    def lines(self) -> DataFrame:
        return parse_invoice_lines(with_raw_date(self.raw("invoice_lines")))

    @cached_property
    def spread_lines(self) -> DataFrame:
        """Like ``lines``, but repartitioned if small so that jobs parsing every field can use all cores."""
        return parse_invoice_lines(
            repartition_if_small(self.raw("invoice_lines"), "row_no")
        )

    @cached_property
    def records(self) -> DataFrame:
        return get_product_records(self.raw("stock_items"))

    @cached_property
    def products(self) -> DataFrame:
        return listed_products(self.records)

    @cached_property
    def accounts(self) -> DataFrame:
        return get_key_accounts(self.raw("customer_list"))

    @cached_property
    def open_orders(self) -> DataFrame:
        return parse_open_orders(self.raw("open_pos"))

    @cached_property
    def rules(self) -> DataFrame:
        return parse_rules(self.raw("allowance_rules"))


Source = Inputs | str

"""Register hooks, similarity functions and validated relations for use in Spark SQL."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from linkscout.operators.evidence import (
    PythonValidator,
    PythonWitness,
    Validator,
    filter_accepted,
    python_validator,
    python_witness,
    drop_witness_columns,
)

_SET_SIMILARITY_SQL = """try_divide(
    size(array_compact(array_intersect(coalesce(first, array()), coalesce(second, array())))),
    size(array_compact(array_union(coalesce(first, array()), coalesce(second, array())))))"""


class SqlRegistry(ExitStack):
    """Temporary functions and views that are dropped on ``close`` or when a ``with`` block exits.

    Only caller-supplied names are registered and existing names are never replaced, so callers can
    safely share a session. A DataFrame created from SQL stays valid after the names are dropped.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark

    def witness(
        self, name: str, hook: PythonWitness, evidence_type: str = "string"
    ) -> None:
        """Register a Python witness hook as the UDF ``name(struct(...))``."""
        self._claim(name)
        self._spark.udf.register(name, python_witness(hook, evidence_type))

    def validator(self, name: str, rule: PythonValidator | str) -> None:
        """Register a validator as the function ``name(positive, negative)``.

        ``rule`` is a Python function, or a SQL expression over the string arrays ``positive`` and
        ``negative``. A SQL expression runs without a Python UDF.
        """
        self._claim(name)
        if isinstance(rule, str):
            self._define(
                name, "positive ARRAY<STRING>, negative ARRAY<STRING>", "BOOLEAN", rule
            )
        else:
            self._spark.udf.register(name, python_validator(rule))

    def similarity(self, name: str) -> None:
        """Register the Jaccard similarity of two string arrays as ``name(first, second)``."""
        self._claim(name)
        self._define(
            name,
            "first ARRAY<STRING>, second ARRAY<STRING>",
            "DOUBLE",
            _SET_SIMILARITY_SQL,
        )

    def relations(
        self,
        name: str,
        df: DataFrame,
        validator: Validator | None = None,
        evidence: bool = False,
    ) -> None:
        """Create a temp view of the accepted relations, with witness columns if ``evidence``."""
        accepted = filter_accepted(df, validator)
        (accepted if evidence else drop_witness_columns(accepted)).createTempView(name)
        self.callback(self._spark.catalog.dropTempView, name)

    def _claim(self, name: str) -> None:
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(f"{name!r} is not a plain SQL name")
        if self._spark.catalog.functionExists(name):
            raise ValueError(f"the session already has a function {name!r}")
        self.callback(self._spark.sql, f"DROP TEMPORARY FUNCTION IF EXISTS {name}")

    def _define(self, name: str, parameters: str, return_type: str, body: str) -> None:
        signature = f"{name}({parameters}) RETURNS {return_type}"
        self._spark.sql(f"CREATE TEMPORARY FUNCTION {signature} RETURN {body}")

"""User-defined Python measures as column expressions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PythonMeasure:
    """A vectorized UDF that returns one value of SQL type ``result_type`` per input row.

    ``compute`` receives a pandas DataFrame with only the ``inputs`` columns. They are Arrow-backed,
    so nullable integers keep full precision, nulls propagate as in SQL, and overflow raises an
    error. If ``compute`` is a module-level function, it must be importable on the executors.
    """

    compute: Callable[[pd.DataFrame], pd.Series]
    inputs: Sequence[str]
    result_type: str

    def column(self) -> Column:
        """Return the measure as an expression, usable wherever an operator accepts a column."""
        compute = self.compute
        input_cols = list(self.inputs)

        def evaluate(*columns: pa.Array) -> pa.Array:
            batch = pa.table(list(columns), names=input_cols).to_pandas(
                types_mapper=pd.ArrowDtype
            )
            return pa.array(compute(batch), from_pandas=True)

        return F.arrow_udf(evaluate, self.result_type)(*input_cols)

"""Running a plain Python function over columns, one Arrow batch at a time."""

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_batched(function: Callable, result_type: str, *columns: Column) -> Column:
    """Apply `function` to each row's values of `columns`."""
    # The code travels with the task, so executors need not have this package installed.
    for module in (__name__, function.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def over_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(array.to_pylist() for array in arrays))), arrow_type
        )

    over_batch.__name__ = function.__name__
    # Without the mark, the optimizer copies the call into every filter on its result and parses twice.
    return F.arrow_udf(over_batch, spark_type).asNondeterministic()(*columns)

"""The scoring plan: embeddings from the distributed lookup join, dense weights broadcast, and the model's
NumPy forward pass on one Arrow batch at a time inside `mapInArrow`. Examples never reach the driver; only the
dense tables (bounded by layer widths) are read there to be broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ctrkit.operators import kernels

OUTPUT_SCHEMA = "row_id bigint, logit double, probability double"


def score_batches(x: DataFrame, model: str, params: dict[str, np.ndarray], config: dict,
                  key: str = "row_id") -> DataFrame:
    """(row_id, logit, probability) for every row of x (columns key, x array<double>[, linear double])."""
    if model not in kernels.KERNELS:
        raise ValueError(f"unknown model {model!r}")
    spark = x.sparkSession
    shared = spark.sparkContext.broadcast({k: np.asarray(v, dtype=float) for k, v in params.items()})
    has_linear = "linear" in x.columns
    cols = [key, "x"] + (["linear"] if has_linear else [])
    forward = kernels.KERNELS[model]
    cfg = dict(config)

    def run(batches):
        P = shared.value
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            ids = batch.column(0)
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            X = flat.reshape(n, -1) if n else np.zeros((0, 0))
            lin = (np.nan_to_num(batch.column(2).to_numpy(zero_copy_only=False).astype(float)) if has_linear
                   else np.zeros(n))
            logit = np.asarray(forward(X, lin, P, cfg), dtype=float)
            prob = 1.0 / (1.0 + np.exp(-logit))
            yield pa.RecordBatch.from_arrays([ids, pa.array(logit), pa.array(prob)],
                                             names=["row_id", "logit", "probability"])

    return x.select(*cols).mapInArrow(run, OUTPUT_SCHEMA)

"""Inference with a user-supplied model: a Python predictor, a pickle file or an ONNX file."""

import pickle
import posixpath
import sys
import traceback
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from crystal_screen.functions import sql
from crystal_screen.kernels.ragged import to_rows, to_structs
from crystal_screen.operators.features import FEATURE_VECTOR, FEATURES
from crystal_screen.sources.folders import Folder
from crystal_screen.storage import Location

MODELS_PER_WORKER = 2

_PREDICTION_SCHEMA = "prediction double, model_error string, model_traceback string"


@dataclass(frozen=True)
class SuppliedModel:
    """Scores rows with the predictor returned by ``load``, which each Python worker loads once and caches.

    The predictor is a function, or an object with a ``predict`` method, that maps a pandas DataFrame
    to one number per row. It receives the columns in ``features``; rows with a missing value in any
    of them are skipped. If it raises, the batch is bisected to isolate the bad rows, and only those
    fail. A model that cannot be loaded fails the job.
    """

    load: Callable[[], object]
    features: Sequence[str]
    # Worker cache key. Unique per instance, so it also distinguishes models loaded from the same path.
    identity: str = field(default_factory=lambda: uuid.uuid4().hex, init=False)

    @classmethod
    def checked(
        cls, load: Callable[[], object], features: Sequence[str] | None = None
    ) -> "SuppliedModel":
        """Load the model once, and refuse unknown features or a wrong number of them before any work.

        Without ``features``, the model takes those in its own ``feature_names_in_``, else all.
        """
        model = load()
        names = tuple(features or getattr(model, "feature_names_in_", FEATURES))
        if unknown := [name for name in names if name not in FEATURES]:
            raise ValueError(
                f"Unknown features: {', '.join(unknown)}. Choose from {', '.join(FEATURES)}."
            )
        if (width := _infer_input_width(model, names)) != len(names):
            raise ValueError(
                f"The model takes {width} features, but would get {len(names)}. Name them in order."
            )
        return cls(load, names)

    @classmethod
    def of(
        cls, predictor: object, features: Sequence[str] | None = None
    ) -> "SuppliedModel":
        """Wrap a small predictor, which is serialized with the tasks. Use :meth:`from_file` for large models."""
        return cls.checked(lambda: predictor, features)

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, features: Sequence[str] | None = None
    ) -> "SuppliedModel":
        """Load an ``.onnx`` or pickle file, which executors read directly from shared storage.

        Unpickling can execute arbitrary code, so only use trusted files.
        """
        folder, filename = posixpath.split(Location(spark, path).uri)
        deserialize = (
            _OnnxPredictor if filename.lower().endswith(".onnx") else pickle.loads
        )
        return cls.checked(lambda: deserialize(Folder(folder).read(filename)), features)

    def predict(self, features: DataFrame) -> DataFrame:
        def predict_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            model = _get_cached_model(self.identity, self.load)
            for featurized, vectors in batches:
                rows = pd.DataFrame(to_rows(vectors, len(FEATURES)), columns=FEATURES)[
                    list(self.features)
                ]
                valid_rows = rows[featurized.to_numpy(zero_copy_only=False)].dropna()
                yield _predict_batch(
                    getattr(model, "predict", model), valid_rows, len(rows)
                )

        prediction_col = arrow_udf(predict_batches, _PREDICTION_SCHEMA)(
            "featurized", expr(FEATURE_VECTOR)
        )
        return sql.expand_struct_once(features, prediction_col)


def _get_cached_model(cache_key: str, load: Callable[[], object]) -> object:
    """Return a model from the per-process LRU cache, loading it on a cache miss.

    The cache cannot be a global in this module, which is serialized with each task and so gets fresh
    globals every time. A broadcast would not work either: a worker evicts broadcasts whenever it runs
    a different step, such as parsing.
    """
    module_name = "crystal_screen_worker_models"
    cache = vars(
        sys.modules.setdefault(module_name, ModuleType(module_name))
    ).setdefault("by_identity", {})
    if cache_key not in cache and len(cache) >= MODELS_PER_WORKER:
        del cache[next(iter(cache))]
    cache[cache_key] = cache.pop(cache_key) if cache_key in cache else load()
    return cache[cache_key]


def _infer_input_width(model: object, feature_names: Sequence[str]) -> int:
    """Return the model's declared input width, or infer it by predicting on a dummy row.

    If every width fails, assume ``feature_names`` is correct: the model may just reject the dummy values.
    """
    if (declared_width := getattr(model, "n_features_in_", None)) is not None:
        return declared_width
    for columns in (
        feature_names,
        *(FEATURES[:width] for width in range(1, len(FEATURES) + 1)),
    ):
        with suppress(Exception):
            getattr(model, "predict", model)(
                pd.DataFrame(np.ones((1, len(columns))), columns=columns)
            )
            return len(columns)
    return len(feature_names)


def _predict_batch(
    predict: Callable, valid_rows: pd.DataFrame, n_rows: int
) -> pa.Array:
    predictions = np.full(n_rows, np.nan)
    errors = [None] * n_rows
    tracebacks = [None] * n_rows
    pending = [valid_rows] if len(valid_rows) else []
    while pending:
        rows = pending.pop()
        try:
            values = np.asarray(predict(rows.reset_index(drop=True)), float).reshape(
                len(rows)
            )
            if not np.isfinite(values).all():
                raise ValueError("the model returned a value that is not finite")
            predictions[rows.index] = values
        except Exception as error:
            if len(rows) > 1:
                pending += [rows.iloc[: len(rows) // 2], rows.iloc[len(rows) // 2 :]]
            else:
                errors[rows.index[0]] = f"{type(error).__name__}: {error}"
                tracebacks[rows.index[0]] = traceback.format_exc()
    return to_structs(
        prediction=pa.array(predictions, from_pandas=True),
        model_error=pa.array(errors, pa.string()),
        model_traceback=pa.array(tracebacks, pa.string()),
    )


class _OnnxPredictor:
    """Runs an ONNX graph with a single matrix input. Requires the optional ``onnxruntime`` package."""

    def __init__(self, content: bytes):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            content, options, providers=["CPUExecutionProvider"]
        )
        (self._matrix,) = self._session.get_inputs()
        self.n_features_in_ = next(
            (width for width in self._matrix.shape[-1:] if isinstance(width, int)), None
        )

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        dtype = np.float64 if self._matrix.type == "tensor(double)" else np.float32
        return self._session.run(None, {self._matrix.name: rows.to_numpy(dtype)})[0]

"""Base class and param helper for this package's `pyspark.ml` stages."""

from typing import Any, ClassVar

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class Stage(DefaultParamsReadable, DefaultParamsWritable):
    """A persistable stage that takes params as keyword arguments and exposes them as `stage[name]`."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**kwargs)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)


def param(name: str, doc: str) -> Param:
    """Declare a param in the body of a stage class."""
    return Param(Params._dummy(), name, doc)

"""Pipeline stages whose fitted state must be exact: medians and population scaling.

Spark's ``Imputer`` uses approximate medians and ``StandardScaler`` the sample
deviation without centring; these estimators fit exact medians and the
population deviation, and save and load with the pipeline.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, functions as F

from cartwheel.ml.stats import exact_medians, mean_std


class _Cols(HasInputCols, HasOutputCols):
    def _pairs(self):
        return list(zip(self.getInputCols(), self.getOutputCols()))


class MedianImputerModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULLs of each input column by its fitted median (as double).

    A column that had no value at all in the training rows is filled with 0.0,
    so the trees never see a missing value.
    """

    medians = Param(Params._dummy(), "medians", "fitted median per input column",
                    typeConverter=TypeConverters.toListFloat)
    present = Param(Params._dummy(), "present", "1 where the column had any value",
                    typeConverter=TypeConverters.toListInt)

    def __init__(self, inputCols=None, outputCols=None, medians=None, present=None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols,
                                          medians=medians, present=present).items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for (src, dst), m, ok in zip(self._pairs(), self.getOrDefault(self.medians),
                                    self.getOrDefault(self.present)):
            value = F.col(src).cast("double")
            cols[dst] = F.coalesce(value, F.lit(float(m) if ok else 0.0))
        return df.withColumns(cols)


class MedianImputer(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the exact median of each input column on the training rows."""

    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols).items() if v is not None})

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        found = exact_medians(df, self.getInputCols())
        medians = [found[c][0] if found[c][0] is not None else 0.0 for c in self.getInputCols()]
        present = [1 if found[c][0] is not None else 0 for c in self.getInputCols()]
        return MedianImputerModel(self.getInputCols(), self.getOutputCols(), medians, present)


class PopulationScalerModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """``(x - mean) / scale`` per column, scale the population deviation or 1."""

    means = Param(Params._dummy(), "means", "fitted means", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "fitted scales", typeConverter=TypeConverters.toListFloat)

    def __init__(self, inputCols=None, outputCols=None, means=None, scales=None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols,
                                          means=means, scales=scales).items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            dst: (F.col(src).cast("double") - F.lit(float(m))) / F.lit(float(s))
            for (src, dst), m, s in zip(self._pairs(), self.getOrDefault(self.means),
                                        self.getOrDefault(self.scales))})


class PopulationScaler(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits mean and population standard deviation of each input column."""

    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols).items() if v is not None})

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        stats = mean_std(df, self.getInputCols())
        means, scales = [], []
        for c in self.getInputCols():
            m, s = stats.get(c, (0.0, 0.0))
            means.append(float(m or 0.0))
            scales.append(float(s) if s else 1.0)
        return PopulationScalerModel(self.getInputCols(), self.getOutputCols(), means, scales)

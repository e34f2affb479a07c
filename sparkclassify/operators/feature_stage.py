"""Customer features as MLlib stages, for use and storage inside a pipeline.

``CustomerFeatures`` fits the same state as ``features.fit_feature_state`` and
its model writes the same values as ``features.feature_vector``, as a vector
column that MLlib classifiers read.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from sparkclassify.operators.features import (DEFAULT_SPEC, FeatureSpec, FeatureState, feature_names, feature_vector,
                                              fit_feature_state)


class _FeatureParams(HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Parameters that the estimator hands on to its model; the column roles are kept as JSON."""

    roles = Param(Params._dummy(), "roles", "column roles, a FeatureSpec as JSON", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(outputCol="features", roles=json.dumps(asdict(DEFAULT_SPEC)))

    @property
    def spec(self) -> FeatureSpec:
        return FeatureSpec(**json.loads(self.getOrDefault(self.roles)))


class CustomerFeatures(Estimator, _FeatureParams):
    """Learns modes, medians, moments and category levels of the role columns.

    ``scale`` turns numerics into z-scores, as linear models need; trees take them
    as they are.  With ``approximate`` the medians come from a bounded sketch.
    """

    scale = Param(Params._dummy(), "scale", "whether numerics become z-scores", TypeConverters.toBoolean)
    approximate = Param(Params._dummy(), "approximate", "whether medians are approximate", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, outputCol: str = "features", scale: bool = True, approximate: bool = False,
                 roles: str | None = None) -> None:
        super().__init__()
        self._setDefault(scale=True, approximate=False)
        self._set(**{name: value for name, value in self._input_kwargs.items() if value is not None})

    def _fit(self, dataset: DataFrame) -> "CustomerFeaturesModel":
        state = fit_feature_state(dataset, self.spec, self.getOrDefault(self.scale), self.getOrDefault(self.approximate))
        model = CustomerFeaturesModel()
        model._set(state=state.to_json())
        return self._copyValues(model)


class CustomerFeaturesModel(Model, _FeatureParams):
    """Adds the feature vector in one projection; the fitted state is a parameter, so it is saved with the stage."""

    state = Param(Params._dummy(), "state", "fitted statistics, a FeatureState as JSON", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()

    @property
    def fitted(self) -> FeatureState:
        return FeatureState.from_json(self.getOrDefault(self.state))

    @property
    def names(self) -> list[str]:
        """What each place of the vector holds."""
        return feature_names(self.fitted, self.spec)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), array_to_vector(feature_vector(dataset, self.fitted, self.spec)))

"""sparkclassify: multiclass classification workflows on Spark.

Customer segmentation (feature preparation, stratified splits, logistic
regression and boosted trees, tuning, a model registry and JSON scoring) and
vegetable image classification (decoding, resizing, augmentation, pooled
features, a softmax head, evaluation and top-k scoring), expressed as
DataFrame jobs, MLlib stages and Structured Streaming queries.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs of this package are shipped with each task by value, so
# executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

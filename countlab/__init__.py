"""countlab: Spark-native analytics for networks of roadside counting sensors.

The library cleans raw 15-minute counter readings, rolls them up to hours and
days, flags outliers, adds site, calendar, holiday and weather context, builds
traffic profiles and rankings, and trains, validates and explains regression
models of daily volume.  Every step is a DataFrame transformation (or an MLlib
estimator) so that the same code runs on a laptop and on a large cluster.

Layout:

* ``countlab.sources``   -- readers and writers for the landed inputs and outputs
* ``countlab.functions`` -- column expressions (calendar, holidays, periods)
* ``countlab.operators`` -- DataFrame -> DataFrame building blocks
* ``countlab.models``    -- splits, encoding, model fitting, tuning, explanation
* ``countlab.plans``     -- end-to-end jobs and named queries over a data folder
* ``countlab.streaming`` -- incremental ingest of newly landed count files
"""

__version__ = "0.1.0"

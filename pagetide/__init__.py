"""Page-view log analytics on Apache Spark.

Each package depends only on those listed before it:

``functions``  column expressions for fields, titles, projects, hours and numbers
``operators``  generic DataFrame operators that stay parallel under key skew
``sources``    readers, writers and table storage
``plans``      analyses, implemented as DataFrame transformations
``models``     forecasting, prediction and clustering
``jobs``       batch jobs that load, merge, index and export
``streaming``  streaming jobs that update results incrementally
``queries``    all of the above, bound to a directory of standard tables
"""

__version__ = "0.1.0"

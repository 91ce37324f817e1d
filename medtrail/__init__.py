"""medtrail: longitudinal patient analytics on Spark.

Event tables go in; cohort statistics, time-windowed sparse features,
rule-based phenotypes, linear and tree classifiers, bagged SGD ensembles,
clusterings and their evaluation come out. Every step is a function from
DataFrames to DataFrames, so Catalyst plans, prunes and parallelises the whole
chain.

Layout:

* ``sources``   readers, clinical loaders and writers (CSV, text, SVMLight, model store)
* ``functions`` column expressions shared by the operators (draws, rounding, parsing, code lists)
* ``operators`` the relational and numeric building blocks
* ``plans``     whole jobs over a folder of tables, one function per job
* ``llm``       texts, vectors and dialogues made ready for training language models
"""

__version__ = "0.1.0"

"""topiclens: text clustering of review corpora on Apache Spark.

The package turns review text into bag-of-words features (word counts,
TF-IDF, hashed TF-IDF), clusters them with seeded Lloyd K-Means or with
Spark ML's K-Means and Bisecting K-Means, and reports per-cluster sizes,
errors and defining terms.  Every step is a DataFrame-in / DataFrame-out
function, so the corpus never has to fit on one machine.

Sub-packages:

* ``sources``   - reading review tables, text files, edit feeds; report I/O
* ``functions`` - column expressions (tokenizer, line splitter, hashing)
* ``operators`` - corpus statistics, features, clustering, cluster metrics
* ``plans``     - end-to-end jobs that read a folder of tables
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

"""sentiflow: tweet-sentiment feature engineering and modelling on Apache Spark.

The library turns large tables of short labelled text into fixed-length word-id
sequences, builds the vocabulary and embedding tables those ids index, prepares
reproducible training batches, and trains, evaluates and applies a small
convolutional sentiment classifier across executors.

Subpackages:

* ``sources``   -- readers for tweet tables, labelled CSV files, JSON-lines
                   feature files, word-vector text files and saved models.
* ``functions`` -- column expressions for text cleaning, tokenizing and id
                   sequence shaping; they stay inside the JVM.
* ``operators`` -- DataFrame-to-DataFrame building blocks: vocabulary layouts,
                   token lookup, gapless numbering, batching, word statistics,
                   and the classifier's scoring and training.
* ``plans``     -- end-to-end jobs and reports over a folder of tables.
* ``streaming`` -- incremental featurizing and scoring with Structured Streaming.
"""

__version__ = "0.1.0"

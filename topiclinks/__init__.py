"""Topic and link clustering of wiki collections on Spark.

The package reads wiki page, link and article dumps, resolves link titles and
redirects into an article graph, turns article text into TF-IDF and topic
vectors, clusters articles by topic (k-means) and by link structure (power
iteration clustering), and scores how far the clusterings agree.

Layout:

* ``sources``   -- readers and writers for dumps, CSV stages, corpus files, models
* ``functions`` -- column expressions (markup stripping, tokenising, log-factorials)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- the multi-stage jobs (graph extraction, text vectorisation, ...)
* ``streaming`` -- incremental link resolution over a stream of link rows
* ``tablequeries`` -- one function per named query, taking ``(spark, tables_dir)``
"""

__all__ = ["session"]

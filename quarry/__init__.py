"""quarry: knowledge curation and retrieval analytics as composable Spark DataFrame functions.

Layers:

* ``sources``   readers and writers (Markdown documents, bronze CSV, chunk JSON Lines, snapshots)
* ``functions`` column expressions (matching keys, splitting rules, dense ids)
* ``operators`` DataFrame-to-DataFrame operators (curation, linking, mart, retrieval, grounding,
  request log, conversations, quality checks)
* ``plans``     jobs that read the platform tables from a folder and run an operator chain
* ``streaming`` Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"

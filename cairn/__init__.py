"""cairn: Spark jobs that turn raw operational extracts into tables people can rely on.

The package is a set of ``DataFrame -> DataFrame`` building blocks (``functions``,
``sources``, ``operators``, ``streaming``) and domain jobs assembled from them
(``plans``). Every job is declared with the DataFrame API so Catalyst can prune
columns, push filters into the Parquet scan and choose join strategies.
"""

from cairn.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]

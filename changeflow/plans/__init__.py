"""Ready-made jobs over landed change logs and feeds.

* ``houses``   -- single-log jobs: current tables, compaction, row kinds, audits, history.
* ``areas``    -- houses joined to site mappings: the area views, key audits, as-of and
  per-cut changes of the joined view.
* ``contacts`` -- members joined one-to-one to phones from a raw change table.
* ``feed_jobs``-- the landed message feed: decoding, quarantine, routing, monitoring, mirrors.
* ``kv_jobs``  -- key-value store contents of a row-kind changelog.

Every job takes ``(spark, source_dir)`` and returns a DataFrame.
"""

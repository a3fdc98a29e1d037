"""Structured Streaming jobs over the session feed.

Each job has two entry points. `start_*` takes any streaming DataFrame and a folder, and returns the
running query. `stream_*` takes `(spark, data_dir)`, replays the stored feed through that query and
returns the result. A job restarted with the same folder resumes from its checkpoint.

No job uses a watermark: late deliveries are always processed, so results do not depend on batch
boundaries. Per-session state is therefore never evicted; use the RocksDB state store on a cluster.
"""

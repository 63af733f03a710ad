"""Jobs over the message tables, one function of (spark, root) per result.

`root` is the folder holding ``<table>.parquet`` files. Jobs that the
original pipeline ran as streams replay their table as a file stream,
checkpoint to a folder of their own and write through exactly-once sinks;
the others are batch jobs over the whole table.
"""

"""Streaming jobs that incrementally update stored tables as responses and files arrive.

They take ``(spark, data_dir, output_dir)`` like the batch jobs, process files added since the last
call with that ``output_dir``, and return the table. Log rows may be duplicated, out of order or
days late, so no job uses a watermark or drops late data.
"""

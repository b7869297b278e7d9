"""End-to-end jobs over a data folder; each module's ``run_<name>(spark, root)`` runs one job.

sales, staff, weblog, cells, staff_graph, messages, slowlog, models, files, streams, extras.
"""

"""sifter: turn tables of captured web pages into clean contact tables with Spark.

The library works on pages that were already captured; it fetches nothing.
Link following is a join against the capture table, pagination is a
reachability computation over next links, and the cleaning of hand-exported
contact sheets is split + posexplode.

Subpackages
-----------
sources    table readers with declared schemas, capture selection, workbook
           and feed (JSON, CSV, XML) readers and writers
functions  column expressions: URL keys, hosts, origins, robots rules, phone
           splitting, and the small HTML tree builder used inside tasks
operators  DataFrame operators: field extraction, link resolution, domain and
           robots filters, request dedup, pagination walk, renumbering,
           connected components, near-duplicate search, text classification
plans      end-to-end jobs and reports built from the operators
streaming  Structured Streaming forms of the capture and sheet jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

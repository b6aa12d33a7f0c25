"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

* ``weblogs``     the topic of JSON log events: decoding, quarantine, HTTP metrics,
                  blacklisted-client alerts, index documents, lateness reports, landing
* ``accesslogs``  raw access-log lines: parsing, geo enrichment, ingest to a topic,
                  reports, and a landed events table the reports can read
* ``feed``        the keyed counter feed: digests, relays, length signatures,
                  lateness labels, sequence and value-quality audits
* ``usage``       resource-usage samples: severity counters, peaks, anomaly scores
* ``clients``     behaviour clusters of client addresses
* ``visitors``    request bursts of clients, location jumps of accounts, broken links
* ``quality``     what was quarantined, from which source and why
"""

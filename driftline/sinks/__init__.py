"""Writers for the delivery targets: files, queue topics, JDBC tables,
search-index documents and key-value entries.

Payload building (what a message or document looks like) is done with native
column expressions; transports are separate so the same job can deliver to a
real broker, database or index, or to a shared folder when none is reachable.
"""

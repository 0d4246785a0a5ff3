"""shelfspark: a Spark engine for a book wholesaler's catalogue feed and its marketplace export.

It reads supplier feeds (ONIX XML, HTML descriptions, media manifests,
image archives), keeps the newest version of every product, applies the
listing rules and publishes create, update and delete deltas as
marketplace CSV files. Every step is a DataFrame operator; jobs in
``shelfspark.plans`` wire them to stored tables.
"""

"""DataFrame-to-DataFrame transformations.

``sessions`` always refers to raw session documents and ``images`` to raw image records. Operators
that take ``keys`` group by those columns and process each group independently, so one query plan
handles any number of venues, snapshots or series.
"""

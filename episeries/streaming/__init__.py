"""Structured Streaming queries that keep stored tables up to date.

Reports can be revised months later, so no query uses a watermark and late data is never dropped. Each function
takes a streaming DataFrame and returns the started query. By default, the query processes all available input and
stops; given a trigger interval such as ``"5 minutes"``, it keeps running. On restart, it resumes from its checkpoint.
"""

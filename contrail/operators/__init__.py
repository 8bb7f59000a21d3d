"""DataFrame -> DataFrame operators: generic ones in ``core`` (latest per key,
flatten, conform, size-checked broadcast, top-n, skew-safe running totals),
the three pipelines' own in ``bookings``, ``revenue`` and ``catalog``, the
declared data checks in ``quality``, and the renewal failure model in
``risk``."""

"""DataFrame operators the reports are composed of: versions, top-1, filters, lookups, totals, rates, logistics, projections."""

"""End-to-end loads that read sources and write warehouse tables.

- ``loads``: the versioned star: initial load, dimension refreshes, incremental sales loads and the
  restartable cycle
- ``plain``: the star without history
- ``merge``: a stored type-2 dimension table updated in place, one merge per extract
- ``corrections``: rows that bring loaded sales in line with later order revisions
- ``summaries``: totals and sketches that every load adds its own share to
- ``backdating``: product names dated by the source, and the sales that this moves
- ``order_months``: the order feed stored by order month
- ``layout``: folder layout and the load-control table
"""

"""lotwise: tax-lot matching and realised capital gains as Spark DataFrame jobs.

Broker statements are loaded into one trade ledger, restated for stock splits, and
replayed per (account, instrument) history to match sales to purchase lots. Matches
are valued at yearly exchange rates, the holding-period exemption is applied, and
gains are totalled per sale, instrument, account and tax year.
"""

STRATEGIES = ("fifo", "lifo", "max_cost", "min_cost", "micol")
HISTORY = ("account_id", "instrument_id")

"""Plans for the gift ledger: campaigns and funds, outright gifts, pledges and pledge payments."""

"""Streaming jobs that incrementally update a table as files arrive in the weeks before the cutover.

None of them uses a watermark: ledger lines can arrive years after their effective date and must not be dropped.
"""

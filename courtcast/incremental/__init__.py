"""Incremental updates of stored results as deliveries (input batches) arrive, without recomputing unaffected parts.

Every update is idempotent: it can be interrupted at any point and retried, and takes effect exactly once. A delivery is
identified by its name and a fingerprint of its rows; reusing a name for different rows raises `DeliveryConflictError`.
"""

"""Structured Streaming jobs that incrementally update dataset tables as files arrive.

API records may arrive weeks late and must not be dropped, so these jobs set no watermark. Unbounded
state is kept in dataset tables rather than in the state store, so it lives in shared storage, is
reduced before each shuffle, and is committed atomically with the output. These tables are sorted
by key, and each micro-batch reads only the ranges covering its own keys.
"""

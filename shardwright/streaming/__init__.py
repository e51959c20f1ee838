"""Restartable streaming jobs that incrementally update tables as files arrive."""

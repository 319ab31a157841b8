"""Structured Streaming jobs over a folder of landed message files.

Every job reads the landing folder as a file stream in landing order, keeps
its progress in a checkpoint, and writes its sinks so that a replayed
micro-batch changes nothing (run-keyed folders and keyed upserts).
"""

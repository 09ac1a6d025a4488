"""Streaming jobs that incrementally update a table as files arrive in an input directory.

Each call processes all available files and stops; the next call resumes from the checkpoint stored with the table.
Watermarks are not used because fetches and corrections can arrive months late and must still be included.
"""

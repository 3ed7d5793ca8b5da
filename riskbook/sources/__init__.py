"""Readers and writers: feeds, the clean loan book, stored score runs, exports."""

"""Readers and writers: bronze tables, CSV folders, file manifests, serving tables and lake views."""

"""Inputs: landed pages, the download request log, and the remote API reader."""

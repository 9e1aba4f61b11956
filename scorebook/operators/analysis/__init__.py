"""Detailed cricket statistics at the innings, player career and team level."""

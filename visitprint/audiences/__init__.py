"""Audience analysis: user origins, overlap and lookalikes."""

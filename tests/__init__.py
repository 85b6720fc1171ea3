"""Tests of the sitemod library."""

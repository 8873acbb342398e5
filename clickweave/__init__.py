"""Web-analytics sessions and paid-media attribution on Apache Spark."""

from clickweave.settings import Amount, ChannelRule, Parameter, Settings, SettingsError

__all__ = ["Amount", "ChannelRule", "Parameter", "Settings", "SettingsError"]

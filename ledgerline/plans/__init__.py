"""Multi-step jobs over the layers: warehouse build and refresh, SCD2
replay, exports, the month-end pack and the named job entry points."""

"""Tables maintained by Structured Streaming.

Uploads can arrive years late and must still be counted, so no stream uses a watermark. Every ``start_``
function takes a streaming DataFrame and a warehouse, checkpoints to that warehouse, and can be stopped
and restarted at any point without losing or duplicating rows. By default a stream processes the
available data and stops; given a trigger interval such as ``"1 minute"`` it keeps running.
"""

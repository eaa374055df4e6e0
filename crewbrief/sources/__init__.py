"""Readers, payload decoders and outbound message encoders."""

-- The name that the report shows for each status code.
SELECT split_part(current_status, '.', 1) AS status_code, current_status
FROM unnest([
    'A. Anti PO Line', 'B. Compliance Blocked', 'C. Shipped', 'D. Master Data Blocker', '01. PO Approval Pending',
    '02. Supplier Confirmation Pending', '03. PI Upload Pending', '04. PI Approval Pending', '05. PI Payment Pending',
    '06. Packaging Pending', '07. Transparency Label Pending', '08. PRD Pending', '09. Under Production',
    '10. PRD Confirmation Pending', '11. IM Sign-Off Pending', '12. Ready for Batching Pending',
    '13. Batch Creation Pending', '14. SM Sign-Off Pending', '15. CI Approval Pending', '16. CI Payment Pending',
    '17. QC Schedule Pending', '18. FFW Booking Missing', '19. Supplier Pickup Date Pending', '20. Pre Pickup Check',
    '21. FOB Pickup Pending', '22. Non FOB Pickup Pending', '23. INB Creation Pending', '24. Mark In-Transit Pending',
    '25. BL Approval Pending', '26. BL Payment Pending - In Transit', '27. BL Payment Pending - Arrived',
    '28. Telex Release Pending', '29. Stock Delivery Pending', '30. Stock Receiving Pending',
    '31. Dispute - PO Closing Pending'
]) names(current_status)
